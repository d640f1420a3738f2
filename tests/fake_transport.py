"""A made-up HTTP transport for the REST source tests: no server, scripted answers."""

ANSWERS: dict[str, list[tuple[int, str]]] = {}


def scripted(url, timeout):
    status, body = ANSWERS[url].pop(0)
    return status, body, url

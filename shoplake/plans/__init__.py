"""Jobs: each takes a session and the folder holding the feed tables and returns a DataFrame.

Jobs compose readers and operators into one lazy plan; writers and the
incremental pipeline live in :mod:`shoplake.plans.lake` and
:mod:`shoplake.plans.pipeline`.
"""

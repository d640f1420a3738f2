"""Reference SQL (DuckDB dialect) for the silver layer, the star schema and the views.

Each constant is one SELECT over the feed tables registered under their own
names (``product_feed``, ``user_feed``, ``cart_feed``, ``category_feed``). The
tests run them in DuckDB and compare with the Spark jobs; they restate each
rule independently of the DataFrame code, so a slip in either shows up.

Rounding follows the Spark jobs: doubles are rounded half up on their shortest
decimal text, and sums of money are taken in decimal.
"""


def initcap(x: str) -> str:
    """Title case on space-separated words, spacing kept."""
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def r2(x: str) -> str:
    """Round a double half up to two places, on its decimal text."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def dsum(x: str) -> str:
    """Exact decimal sum of a double column."""
    return f"sum(CAST(CAST({x} AS VARCHAR) AS DECIMAL(30,6)))"


def rd(x: str) -> str:
    """Round a decimal half up to two places, as a double."""
    return f"CAST(round({x}, 2) AS DOUBLE)"


def millionths(x: str) -> str:
    """A decimal of six places as a whole number of millionths."""
    return f"CAST(replace(CAST({x} AS VARCHAR), '.', '') AS HUGEINT)"


def ratio(n: str, d: str) -> str:
    """Divide whole numbers and round half up to two places, exactly; null for a divisor of 0."""
    return f"sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // NULLIF(2 * abs({d}), 0)) / 100.0"


VALID = "regexp_full_match(batch_id, '[0-9]{14}')"

ISO_INSTANT = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"
)


def latest(select_sql: str, keys: list[str], columns: list[str]) -> str:
    """Keep, per key, the greatest batch and then the least row by the other columns."""
    rest = [c for c in columns if c not in keys and c != "batch_id"]
    order = ", ".join(["batch_id DESC"] + [f"{c} ASC NULLS LAST" for c in rest])
    part = ", ".join(keys)
    return (
        f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {part} ORDER BY {order}) AS rn FROM ({select_sql})) WHERE rn = 1"
    )


PRODUCT_CANDIDATES_SQL = f"""
SELECT CAST(id AS INTEGER) AS product_id, {initcap('title')} AS product_name,
  description AS product_description, lower(category) AS category_slug,
  CASE WHEN brand IS NULL OR trim(brand) = '' THEN 'other' ELSE brand END AS brand_name,
  sku, price AS list_price, discountPercentage AS discount_pct,
  {r2('price * (1 - discountPercentage / 100)')} AS net_unit_price, rating,
  CAST(stock AS INTEGER) AS stock_quantity, availabilityStatus AS availability_status,
  CAST(minimumOrderQuantity AS INTEGER) AS minimum_order_quantity,
  warrantyInformation AS warranty_information, shippingInformation AS shipping_information,
  returnPolicy AS return_policy, weight, dimensions.width AS width, dimensions.height AS height,
  dimensions.depth AS depth, thumbnail AS thumbnail_url, tags,
  CASE WHEN stock <= 10 THEN 'LOW_STOCK' WHEN stock <= 50 THEN 'WATCH' ELSE 'HEALTHY' END AS inventory_risk,
  batch_id
FROM product_feed WHERE {VALID} AND id IS NOT NULL
"""
SILVER_PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_description", "category_slug", "brand_name", "sku",
    "list_price", "discount_pct", "net_unit_price", "rating", "stock_quantity",
    "availability_status", "minimum_order_quantity", "warranty_information",
    "shipping_information", "return_policy", "weight", "width", "height", "depth",
    "thumbnail_url", "tags", "inventory_risk", "batch_id",
]
SILVER_PRODUCTS_SQL = latest(PRODUCT_CANDIDATES_SQL, ["product_id"], SILVER_PRODUCT_COLUMNS)

SILVER_CATEGORIES_SQL = latest(
    f"""SELECT lower(slug) AS category_slug, {initcap('name')} AS category_name, url AS category_url, batch_id
    FROM category_feed WHERE {VALID} AND slug IS NOT NULL""",
    ["category_slug"],
    ["category_slug", "category_name", "category_url", "batch_id"],
)

BIRTH_DATE = (
    "CASE WHEN regexp_full_match(birthDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN "
    "try_cast(split_part(birthDate, '-', 1) || '-' || lpad(split_part(birthDate, '-', 2), 2, '0') || '-' "
    "|| lpad(split_part(birthDate, '-', 3), 2, '0') AS DATE) END"
)
SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "gender", "age", "birth_date", "city",
    "state", "country", "postal_code", "company_name", "company_department", "job_title",
    "age_group", "batch_id",
]
CUSTOMER_CANDIDATES_SQL = f"""SELECT CAST(id AS INTEGER) AS customer_id, {initcap("concat_ws(' ', firstName, lastName)")} AS customer_name,
    email, phone, gender, CAST(age AS INTEGER) AS age, {BIRTH_DATE} AS birth_date,
    address.city AS city, address.state AS state, address.country AS country, address.postalCode AS postal_code,
    company.name AS company_name, company.department AS company_department, company.title AS job_title,
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
         WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group, batch_id
    FROM user_feed WHERE {VALID} AND id IS NOT NULL"""
SILVER_CUSTOMERS_SQL = latest(CUSTOMER_CANDIDATES_SQL, ["customer_id"], SILVER_CUSTOMER_COLUMNS)

SILVER_CART_COLUMNS = [
    "cart_id", "customer_id", "cart_gross_amount", "cart_net_amount", "total_products",
    "total_quantity", "cart_discount_amount", "cart_discount_pct", "batch_id",
]
CART_CANDIDATES_SQL = f"""SELECT CAST(id AS INTEGER) AS cart_id, CAST(userId AS INTEGER) AS customer_id,
    total AS cart_gross_amount, discountedTotal AS cart_net_amount,
    CAST(totalProducts AS INTEGER) AS total_products, CAST(totalQuantity AS INTEGER) AS total_quantity,
    total - discountedTotal AS cart_discount_amount,
    CASE WHEN total > 0 THEN {r2('(total - discountedTotal) / total * 100')} ELSE 0.0 END AS cart_discount_pct,
    batch_id
    FROM cart_feed WHERE {VALID} AND id IS NOT NULL"""
SILVER_CARTS_SQL = latest(CART_CANDIDATES_SQL, ["cart_id"], SILVER_CART_COLUMNS)

SILVER_CART_ITEM_COLUMNS = [
    "cart_id", "product_id", "customer_id", "product_name", "unit_price", "quantity",
    "line_gross_amount", "line_discount_pct", "line_net_amount", "line_discount_amount", "batch_id",
]
SILVER_CART_ITEMS_SQL = latest(
    f"""SELECT CAST(id AS INTEGER) AS cart_id, CAST(l.id AS INTEGER) AS product_id,
    CAST(userId AS INTEGER) AS customer_id, l.title AS product_name, l.price AS unit_price,
    CAST(l.quantity AS INTEGER) AS quantity, l.total AS line_gross_amount,
    l.discountPercentage AS line_discount_pct, l.discountedTotal AS line_net_amount,
    l.total - l.discountedTotal AS line_discount_amount, batch_id
    FROM (SELECT id, userId, batch_id, unnest(products) AS l FROM cart_feed WHERE {VALID} AND id IS NOT NULL)
    WHERE l.id IS NOT NULL""",
    ["cart_id", "product_id"],
    SILVER_CART_ITEM_COLUMNS,
)

SILVER_REVIEW_COLUMNS = [
    "product_id", "reviewer_email", "review_timestamp", "product_name", "category_slug",
    "review_rating", "review_comment", "reviewer_name", "sentiment_label", "batch_id",
]
SILVER_PRODUCT_REVIEWS_SQL = latest(
    f"""SELECT CAST(id AS INTEGER) AS product_id, r.reviewerEmail AS reviewer_email,
    CASE WHEN regexp_full_match(r.date, '{ISO_INSTANT}') THEN try_cast(r.date AS TIMESTAMPTZ) END AS review_timestamp,
    title AS product_name, lower(category) AS category_slug, CAST(r.rating AS INTEGER) AS review_rating,
    r.comment AS review_comment, r.reviewerName AS reviewer_name,
    CASE WHEN r.rating >= 4 THEN 'POSITIVE' WHEN r.rating = 3 THEN 'NEUTRAL' ELSE 'NEGATIVE' END AS sentiment_label,
    batch_id
    FROM (SELECT id, title, category, batch_id, unnest(reviews) AS r FROM product_feed WHERE {VALID} AND id IS NOT NULL)
    WHERE r.reviewerEmail IS NOT NULL""",
    ["product_id", "reviewer_email", "review_timestamp"],
    SILVER_REVIEW_COLUMNS,
)

DIM_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.product_description, p.category_slug,
  coalesce(c.category_name, {initcap("replace(p.category_slug, '-', ' ')")}) AS category_name,
  p.brand_name, p.sku, p.list_price, p.discount_pct, p.net_unit_price, p.rating, p.stock_quantity,
  p.availability_status, p.inventory_risk, p.minimum_order_quantity, p.warranty_information,
  p.shipping_information, p.return_policy, p.weight, p.width, p.height, p.depth, p.thumbnail_url
FROM ({SILVER_PRODUCTS_SQL}) p LEFT JOIN ({SILVER_CATEGORIES_SQL}) c ON p.category_slug = c.category_slug
"""

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, email, phone, gender, age, age_group, birth_date, city, state,
  country, postal_code, company_name, company_department, job_title
FROM ({SILVER_CUSTOMERS_SQL})
"""

DIM_CARTS_SQL = f"""
SELECT cart_id, customer_id, cart_gross_amount, cart_net_amount, cart_discount_amount,
  cart_discount_pct, total_products, total_quantity
FROM ({SILVER_CARTS_SQL})
"""

FACT_SALES_SQL = f"""
SELECT CAST(i.cart_id AS VARCHAR) || '-' || CAST(i.product_id AS VARCHAR) AS sales_line_id,
  i.cart_id, coalesce(c.customer_id, i.customer_id) AS customer_id, i.product_id,
  coalesce(p.product_name, i.product_name) AS product_name, p.category_slug, p.category_name,
  p.brand_name, i.unit_price, i.quantity, i.line_gross_amount, i.line_discount_pct,
  i.line_discount_amount, i.line_net_amount, p.stock_quantity, p.inventory_risk,
  DATE '2026-03-10' AS snapshot_date, {r2('i.line_net_amount * 0.35')} AS gross_margin_proxy
FROM ({SILVER_CART_ITEMS_SQL}) i
LEFT JOIN ({DIM_CARTS_SQL}) c ON i.cart_id = c.cart_id
LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON i.product_id = p.product_id
"""

REVIEW_TS_TEXT = "CAST(CAST(r.review_timestamp AS TIMESTAMP) AS VARCHAR)"
FACT_PRODUCT_REVIEWS_SQL = f"""
SELECT sha256(concat_ws('|', CAST(r.product_id AS VARCHAR), r.reviewer_email, {REVIEW_TS_TEXT})) AS review_id,
  r.product_id, coalesce(p.product_name, r.product_name) AS product_name,
  coalesce(p.category_slug, r.category_slug) AS category_slug, p.category_name, p.brand_name,
  r.review_rating, r.sentiment_label, r.review_timestamp, r.reviewer_name, r.reviewer_email
FROM ({SILVER_PRODUCT_REVIEWS_SQL}) r LEFT JOIN ({DIM_PRODUCTS_SQL}) p ON r.product_id = p.product_id
"""

CATEGORY_REVENUE_SQL = f"""
SELECT category_slug, category_name, count(DISTINCT cart_id) AS carts,
  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products_sold,
  CAST(sum(quantity) AS BIGINT) AS units_sold,
  {rd(dsum('line_gross_amount'))} AS gross_revenue, {rd(dsum('line_discount_amount'))} AS discount_amount,
  {rd(dsum('line_net_amount'))} AS net_revenue, {rd(dsum('gross_margin_proxy'))} AS gross_margin_proxy,
  {ratio(millionths(dsum('line_net_amount')), '(1000000 * count(DISTINCT cart_id))')} AS revenue_per_cart,
  {ratio('(100 * ' + millionths(dsum('line_discount_amount')) + ')', millionths(dsum('line_gross_amount')))} AS effective_discount_pct
FROM ({FACT_SALES_SQL}) GROUP BY category_slug, category_name
"""

CUSTOMER_VALUE_SQL = f"""
WITH s AS (
  SELECT customer_id, count(DISTINCT cart_id) AS carts, count(DISTINCT product_id) AS products,
    CAST(sum(quantity) AS BIGINT) AS units, {dsum('line_net_amount')} AS net,
    {dsum('line_discount_amount')} AS discount
  FROM ({FACT_SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.gender, c.age_group, c.city, c.state, c.country,
  coalesce(s.carts, 0) AS carts, coalesce(s.products, 0) AS distinct_products,
  coalesce(s.units, 0) AS units_purchased, coalesce({rd('s.net')}, 0.0) AS net_revenue,
  coalesce({rd('s.discount')}, 0.0) AS discount_amount,
  coalesce({ratio(millionths('s.net'), '(1000000 * s.carts)')}, 0.0) AS avg_order_value,
  CASE WHEN coalesce({rd('s.net')}, 0) >= 3000 THEN 'VIP' WHEN coalesce({rd('s.net')}, 0) >= 1000 THEN 'GROWTH'
       WHEN coalesce({rd('s.net')}, 0) > 0 THEN 'STANDARD' ELSE 'NO_PURCHASE' END AS customer_value_segment
FROM ({DIM_CUSTOMERS_SQL}) c LEFT JOIN s ON c.customer_id = s.customer_id
"""

INVENTORY_RISK_REPORT_SQL = f"""
WITH s AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, {dsum('line_net_amount')} AS net
  FROM ({FACT_SALES_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id),
ref(inventory_risk, priority, action) AS (VALUES
  ('LOW_STOCK', 1, 'Reorder immediately'),
  ('WATCH', 2, 'Monitor demand and supplier lead time'),
  ('HEALTHY', 3, 'No immediate replenishment action'))
SELECT p.product_id, p.product_name, p.category_slug, p.category_name, p.brand_name,
  p.stock_quantity, p.inventory_risk, CAST(ref.priority AS BIGINT) AS replenishment_priority,
  ref.action AS recommended_action, coalesce(s.units, 0) AS units_sold,
  coalesce({rd('s.net')}, 0.0) AS net_revenue, p.rating, p.availability_status
FROM ({DIM_PRODUCTS_SQL}) p LEFT JOIN s ON p.product_id = s.product_id
LEFT JOIN ref ON p.inventory_risk = ref.inventory_risk
"""

PRODUCT_REVIEW_HEALTH_SQL = f"""
WITH r AS (
  SELECT product_id, count(*) AS n, avg(review_rating) AS a,
    count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS pos,
    count(*) FILTER (WHERE sentiment_label = 'NEUTRAL') AS neu,
    count(*) FILTER (WHERE sentiment_label = 'NEGATIVE') AS neg
  FROM ({FACT_PRODUCT_REVIEWS_SQL}) GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category_slug, p.category_name, p.brand_name,
  coalesce(r.n, 0) AS review_count, {r2('r.a')} AS avg_review_rating,
  coalesce(r.pos, 0) AS positive_reviews, coalesce(r.neu, 0) AS neutral_reviews,
  coalesce(r.neg, 0) AS negative_reviews,
  CASE WHEN coalesce(r.n, 0) = 0 THEN 'NO_REVIEWS' WHEN r.a >= 4 THEN 'HEALTHY'
       WHEN r.a >= 3 THEN 'WATCH' ELSE 'QUALITY_RISK' END AS review_health
FROM ({DIM_PRODUCTS_SQL}) p LEFT JOIN r ON p.product_id = r.product_id
"""

CATEGORY_REVENUE_RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY net_revenue DESC, category_slug ASC NULLS LAST,
  category_name ASC NULLS LAST) AS INTEGER) AS position FROM ({CATEGORY_REVENUE_SQL})
"""
CUSTOMER_VALUE_RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS INTEGER) AS position
FROM ({CUSTOMER_VALUE_SQL})
"""
REPLENISHMENT_QUEUE_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY replenishment_priority, net_revenue DESC, product_id) AS INTEGER)
  AS position FROM ({INVENTORY_RISK_REPORT_SQL})
"""
REVIEW_HEALTH_RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY avg_review_rating ASC NULLS FIRST, product_id) AS INTEGER)
  AS position FROM ({PRODUCT_REVIEW_HEALTH_SQL})
"""

"""The five published marts as SQL over the warehouse's tables.

Stored as text, a view reads whatever the tables hold when it is queried, and Spark
chooses its joins at that time. Rounding follows ``functions.numeric``.
"""

from __future__ import annotations

from starmart.schemas import MONTH_NAMES, UNKNOWN_KEY


def _mean(column: str, places: int, kind: str) -> str:
    """Mean rounded once, half away from zero, by whole-number division."""
    total, rows = f"CAST(SUM({column}) AS DECIMAL(28,2))", f"COUNT({column})"
    doubled = f"ABS({total}) * CAST({2 * 10**places} AS DECIMAL(8,0)) + {rows}"
    whole = f"CAST(({doubled}) DIV NULLIF(2 * {rows}, 0) AS DECIMAL(20,0))"
    return f"CAST(IF({total} < 0, -1, 1) * {whole} * {10.0**-places:.{places}f} AS {kind})"


def _late_share() -> str:
    return "CAST(ROUND(CAST(100 * COUNT_IF(f.is_late) AS DECIMAL(20,0)) / COUNT(*), 2) AS DECIMAL(5,2))"


def mart_views(schema: str) -> dict[str, str]:
    """View name -> SELECT over the tables of ``schema``."""
    revenue, avg_price = "CAST(SUM(f.price) AS DECIMAL(20,2)) AS revenue", f"{_mean('f.price', 2, 'DECIMAL(14,2)')} AS avg_price"
    days = ", ".join(f"{_mean(f'f.{c}_days', 1, 'DECIMAL(10,1)')} AS avg_{c}_days" for c in ("actual", "promised"))
    names = ", ".join(f"'{name}'" for name in MONTH_NAMES)
    return {
        "revenue_by_category": f"""
            SELECT p.category, COUNT(*) AS items, COUNT(DISTINCT f.order_id) AS orders, {revenue}, {avg_price}
            FROM {schema}.fact_sales f JOIN {schema}.dim_product p ON p.product_key = f.product_key
            WHERE f.product_key <> {UNKNOWN_KEY}
            GROUP BY p.category ORDER BY revenue DESC NULLS FIRST""",
        "orders_by_state": f"""
            SELECT c.state, COUNT(DISTINCT f.order_id) AS orders, COUNT(*) AS items, {revenue},
                   {_mean('f.freight', 2, 'DECIMAL(14,2)')} AS avg_freight, {avg_price}
            FROM {schema}.fact_sales f JOIN {schema}.dim_customer c ON c.customer_key = f.customer_key
            WHERE f.customer_key <> {UNKNOWN_KEY}
            GROUP BY c.state ORDER BY orders DESC""",
        "monthly_sales": f"""
            SELECT year, month, ELEMENT_AT(ARRAY({names}), month) AS month_name, MAKE_DATE(year, month, 1) AS month_start,
                   COUNT(DISTINCT f.order_id) AS orders, COUNT(*) AS items, {revenue}, {avg_price}
            FROM (SELECT *, CAST(purchase_date_key DIV 10000 AS INT) AS year,
                         CAST(purchase_date_key DIV 100 % 100 AS INT) AS month FROM {schema}.fact_sales) f
            GROUP BY year, month ORDER BY year, month""",
        "seller_delivery": f"""
            SELECT s.state, s.seller_id, COUNT(*) AS items, COUNT_IF(f.is_late) AS late_items, {_late_share()} AS late_pct, {days}
            FROM {schema}.fact_sales f JOIN {schema}.dim_seller s ON s.seller_key = f.seller_key
            WHERE f.seller_key <> {UNKNOWN_KEY} AND f.actual_days IS NOT NULL
            GROUP BY s.state, s.seller_id""",
        "review_vs_delivery": f"""
            SELECT f.review_score, COUNT(*) AS items, {days}, {_late_share()} AS late_pct
            FROM {schema}.fact_sales f
            WHERE f.actual_days IS NOT NULL AND f.review_score IS NOT NULL
            GROUP BY f.review_score ORDER BY f.review_score""",
    }

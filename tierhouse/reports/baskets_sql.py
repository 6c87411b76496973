"""DuckDB SQL equivalents of the `baskets` reports that have exact results."""

_MEMBERS_CTE = """
WITH members AS (
    SELECT DISTINCT id_pedido AS basket, id_produto AS product
    FROM pedido_item WHERE id_pedido IS NOT NULL AND id_produto IS NOT NULL
), everything AS (
    SELECT count(DISTINCT basket) AS all_baskets FROM members
)"""

BASKET_PAIRS = f"""{_MEMBERS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holders FROM members
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets, a.holders AS baskets_a,
       b.holders AS baskets_b, count(*) / a.holders AS confidence,
       count(*) * (FROM everything) / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.holders, b.holders HAVING count(*) >= 3
"""

_ITEMSET_CTES = ", ".join(f"""size_{size} AS (
        SELECT basket, list_append(items, product) AS grown, count(*) OVER (PARTITION BY grown) AS baskets
        FROM size_{size - 1} smaller(basket, items) JOIN members USING (basket) WHERE product > items[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, (FROM everything) / 10000)
    )""" for size in (2, 3, 4))

FREQUENT_PRODUCT_SETS = f"""{_MEMBERS_CTE}, size_1 AS (SELECT basket, [product] FROM members), {_ITEMSET_CTES}
SELECT DISTINCT array_to_string(grown, ',') AS products, len(grown)::INT AS set_size, baskets,
       baskets / (FROM everything) AS support
FROM (FROM size_2 UNION ALL FROM size_3 UNION ALL FROM size_4)
"""

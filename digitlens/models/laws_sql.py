"""DuckDB reference queries for the ``laws`` results that can be expressed in SQL."""

from digitlens.plans.inputs_sql import QUOTE_DIGITS, with_sector_sql

LEARNED_SECTOR_LAW = f"""
    SELECT sector, measure, train_n, count(*) AS test_n,
           avg(-ln((trained + 90 * p) / (train_n + 90))) AS learned_loss,
           avg(-ln(p)) AS standard_loss
    FROM (
        SELECT sector, measure, date < '2015-01-01' AS trains, log10(1 + 1 / d12) AS p,
               count(*) FILTER (trains) OVER (PARTITION BY sector, measure) AS train_n,
               count(*) FILTER (trains) OVER (PARTITION BY sector, measure, d12) AS trained
        FROM ({with_sector_sql(QUOTE_DIGITS)}) WHERE d12 IS NOT NULL)
    WHERE NOT trains GROUP BY ALL
"""

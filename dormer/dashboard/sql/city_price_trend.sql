WITH months AS (
    SELECT city, year, month, year * 12 + month AS number, count(*) AS n, sum(price_per_m2) AS total
    FROM (${published_listings})
    WHERE price_per_m2 > 0 AND city IS NOT NULL AND year IS NOT NULL
    GROUP BY city, year, month
)
SELECT
    this.city,
    this.year,
    this.month,
    this.n AS listings,
    this.total / this.n AS avg_price_per_m2,
    sum(past.total) FILTER (past.number > this.number - 12)
        / sum(past.n) FILTER (past.number > this.number - 12) AS avg_12_months,
    this.total / this.n
        / max(past.total / past.n) FILTER (past.number = this.number - 12) AS year_ratio
FROM months AS this
JOIN months AS past ON past.city = this.city AND this.number - past.number BETWEEN 0 AND 12
GROUP BY this.city, this.year, this.month, this.n, this.total

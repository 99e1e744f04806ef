-- The three main products' balances at each quarter's end, overall and for home requests.
SELECT quarter_end,
       (sum(size_gb) FILTER (product_code = 1))::DECIMAL(25, 2) AS computational,
       (sum(size_gb) FILTER (product_code = 4))::DECIMAL(25, 2) AS market,
       (sum(size_gb) FILTER (product_code = 10))::DECIMAL(25, 2) AS vault,
       (sum(size_gb) FILTER (product_code = 1 AND institution_code = 2))::DECIMAL(25, 2) AS home_computational,
       (sum(size_gb) FILTER (product_code = 4 AND institution_code = 2))::DECIMAL(25, 2) AS home_market,
       (sum(size_gb) FILTER (product_code = 10 AND institution_code = 2))::DECIMAL(25, 2) AS home_vault
FROM {{report_quarters}} LEFT JOIN {{ledger_entries}} entries ON last_modified < t
WHERE quarter_label >= '2014Q3'
GROUP BY quarter_end

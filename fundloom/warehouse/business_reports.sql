-- The thirty standard business reports, in Spark SQL over the warehouse's tables.
--
-- Means are written as sum / count, so that they are rounded once. Every report is sorted for
-- reading, with a tie-break that makes its order repeatable.

CREATE TEMPORARY VIEW rated_fund AS
SELECT *
FROM fund_master
JOIN (
    SELECT * EXCEPT (scheme_name, fund_house, category, plan, expense_ratio_pct, source_file, created_at, batch_no)
    FROM scheme_performance
) USING (amfi_code);

-- report: schemes_per_house
SELECT fund_house, count(*) AS total_schemes,
       count_if(plan = 'Direct') AS direct_plans, count_if(plan = 'Regular') AS regular_plans
FROM fund_master
GROUP BY ALL
ORDER BY total_schemes DESC, fund_house;

-- report: expense_by_category
SELECT category, plan, round(sum(fee) / count(fee), 2) AS avg_expense_ratio_pct,
       min(fee) AS min_expense_ratio_pct, max(fee) AS max_expense_ratio_pct, count(*) AS fund_count
FROM (SELECT category, plan, expense_ratio_pct AS fee FROM fund_master)
GROUP BY ALL
ORDER BY ALL;

-- report: expensive_funds
SELECT amfi_code, scheme_name, fund_house, category, plan, expense_ratio_pct
FROM fund_master
WHERE expense_ratio_pct > 1.5
ORDER BY expense_ratio_pct DESC, amfi_code;

-- report: volume_by_type
SELECT *, round(100BD * transaction_count / sum(transaction_count) OVER (), 1) AS pct_of_total
FROM (
    SELECT transaction_type, count(*) AS transaction_count, sum(amount_inr) AS total_amount_inr,
           round(sum(amount_inr) / count(*)) AS avg_ticket_size_inr
    FROM investor_transactions
    GROUP BY ALL
)
ORDER BY total_amount_inr DESC, transaction_type;

-- report: sip_trend
SELECT date_format(report_month, 'yyyy-MM') AS report_month,
       sip_inflow_crore, active_sip_accounts_crore, new_sip_accounts_lakh,
       coalesce(string(round(yoy_growth_pct, 1)), 'N/A (first year)') AS yoy_growth_pct
FROM monthly_sip_inflows
ORDER BY ALL;

-- report: investor_demographics
SELECT age_group, gender, count(DISTINCT investor_id) AS unique_investors, count(*) AS total_transactions
FROM investor_transactions
GROUP BY ALL
ORDER BY ALL NULLS LAST;

-- report: top_rated_funds
SELECT amfi_code, scheme_name, fund_house, category, plan, morningstar_rating, return_3yr_pct, sharpe_ratio
FROM rated_fund
WHERE morningstar_rating = 5
ORDER BY return_3yr_pct DESC, amfi_code;

-- report: top_by_5yr_return
SELECT amfi_code, scheme_name, fund_house, category, return_1yr_pct, return_3yr_pct, return_5yr_pct,
       benchmark_3yr_pct, return_3yr_pct - benchmark_3yr_pct AS alpha_vs_benchmark, morningstar_rating
FROM scheme_performance
ORDER BY return_5yr_pct DESC, amfi_code
LIMIT 10;

-- report: risk_adjusted_ranking
SELECT amfi_code, scheme_name, fund_house, category, return_3yr_pct, std_dev_ann_pct,
       sharpe_ratio, sortino_ratio, max_drawdown_pct, risk_grade
FROM rated_fund
WHERE sharpe_ratio > 0
ORDER BY sharpe_ratio DESC, amfi_code;

-- report: strong_houses
SELECT fund_house, count(*) AS schemes_count,
       round(sum(return_3yr_pct) / count(return_3yr_pct), 2) AS avg_3yr_return,
       round(sum(sharpe_ratio) / count(sharpe_ratio), 2) AS avg_sharpe_ratio,
       min(return_3yr_pct) AS min_3yr_return, max(return_3yr_pct) AS max_3yr_return
FROM rated_fund
GROUP BY fund_house
HAVING sum(return_3yr_pct) > 12 * count(return_3yr_pct)
ORDER BY avg_3yr_return DESC, fund_house;

-- report: city_tier_flows
SELECT *, round(100BD * transaction_count / sum(transaction_count) OVER (), 1) AS pct_transactions
FROM (
    SELECT city_tier, count(*) AS transaction_count, count(DISTINCT investor_id) AS unique_investors,
           round(sum(amount_inr) / 10000000, 2) AS total_inflow_crore,
           round(sum(amount_inr) / count(*)) AS avg_ticket_size
    FROM investor_transactions
    WHERE transaction_type IN ('SIP', 'Lumpsum')
    GROUP BY ALL
)
ORDER BY total_inflow_crore DESC, city_tier;

-- report: category_mom_change
SELECT category, report_month AS month_start, net_inflow_crore,
       net_inflow_crore - lag(net_inflow_crore) OVER series AS mom_change_crore
FROM category_inflows
WINDOW series AS (PARTITION BY category ORDER BY report_month)
ORDER BY category, month_start;

-- report: sector_concentration
SELECT scheme_name, fund_house, sector, sum(weight) AS sector_weight_pct, sum(stocks) AS stocks_in_sector
FROM (SELECT amfi_code, sector, sum(weight_pct) AS weight, count(*) AS stocks FROM portfolio_holdings GROUP BY ALL)
JOIN fund_master USING (amfi_code)
GROUP BY ALL
ORDER BY scheme_name, fund_house, sector_weight_pct DESC, sector;

-- report: above_average_aum
SELECT amfi_code, scheme_name, fund_house, category, aum_crore, round(mean_aum) AS category_avg_aum_crore
FROM scheme_performance
JOIN (SELECT category, sum(aum_crore) / count(aum_crore) AS mean_aum FROM scheme_performance GROUP BY ALL)
    USING (category)
WHERE aum_crore > mean_aum
ORDER BY category, aum_crore DESC, amfi_code;

-- report: payment_modes
SELECT payment_mode, transaction_type, count(*) AS transactions, round(sum(amount_inr) / count(*)) AS avg_amount
FROM investor_transactions
GROUP BY ALL
ORDER BY transactions DESC, payment_mode, transaction_type;

-- report: peer_ranking
-- Ranks come from each group's histogram of returns, so no window sees every fund of a group.
WITH histogram AS (
    SELECT sub_category AS mandate, plan AS sold_as, return_3yr_pct AS earned, count(*) AS tied
    FROM rated_fund
    GROUP BY ALL
), standings AS (
    SELECT *, sum(tied) OVER (PARTITION BY mandate, sold_as ORDER BY earned DESC) - tied + 1 AS standing,
           sum(tied) OVER (PARTITION BY mandate, sold_as) AS peers_count
    FROM histogram
)
SELECT amfi_code, scheme_name, fund_house, sub_category, plan, return_3yr_pct,
       standing AS rank_3yr_in_category, peers_count,
       if(standing = 1, '🥇 Category Topper',
          elt(int(4 * (standing - 1) div peers_count + 1),
              '🟢 Top Quartile', '🟡 Second Quartile', '🟠 Third Quartile', '🔴 Bottom Quartile')) AS quartile_label
FROM rated_fund
JOIN standings ON sub_category = mandate AND plan = sold_as AND return_3yr_pct <=> earned
ORDER BY sub_category, plan, rank_3yr_in_category, amfi_code;

-- report: benchmark_beaters
SELECT amfi_code, scheme_name, fund_house, category, plan,
       return_1yr_pct, return_3yr_pct, return_5yr_pct, benchmark_3yr_pct, alpha,
       size(filter(array(return_1yr_pct, return_3yr_pct, return_5yr_pct), earned -> earned > benchmark_3yr_pct))
           AS periods_beating_benchmark,
       elt(periods_beating_benchmark + 1,
           'Underperformer ❌', 'Inconsistent', 'Moderate Outperformer', 'Consistent Outperformer ✅')
           AS performance_label
FROM rated_fund
ORDER BY periods_beating_benchmark DESC, return_3yr_pct DESC, amfi_code;

-- report: nav_moving_averages
WITH months AS (
    SELECT amfi_code, trunc(nav_date, 'month') AS month_start,
           CAST(sum(nav) / count(*) AS decimal(12, 4)) AS avg_monthly_nav
    FROM nav_history
    GROUP BY ALL
)
SELECT amfi_code, scheme_name, month_start, avg_monthly_nav,
       round(sum(avg_monthly_nav) OVER quarter / count(*) OVER quarter, 4) AS nav_3m_moving_avg,
       round(sum(avg_monthly_nav) OVER year / count(*) OVER year, 4) AS nav_12m_moving_avg
FROM months
JOIN fund_master USING (amfi_code)
WINDOW quarter AS (PARTITION BY amfi_code ORDER BY month_start ROWS 2 PRECEDING),
       year AS (PARTITION BY amfi_code ORDER BY month_start ROWS 11 PRECEDING)
ORDER BY scheme_name, amfi_code, month_start;

-- report: annual_nav_returns
WITH years AS (
    SELECT amfi_code, year(nav_date) AS nav_year, min_by(nav, nav_date) AS opening, max_by(nav, nav_date) AS closing
    FROM nav_history
    GROUP BY ALL
)
SELECT amfi_code, scheme_name, fund_house, nav_year,
       round(opening, 2) AS year_start_nav, round(closing, 2) AS year_end_nav,
       round(100 * (closing - opening) / opening, 2) AS annual_return_pct
FROM years
JOIN fund_master USING (amfi_code)
ORDER BY scheme_name, amfi_code, nav_year;

-- report: aum_market_share
SELECT snapshot_date, fund_house, aum_crore,
       round(try_divide(100 * aum_crore, sum(aum_crore) OVER (PARTITION BY snapshot_date)), 2) AS market_share_pct,
       rank() OVER by_size AS market_rank,
       aum_crore - lag(aum_crore) OVER by_date AS qoq_aum_change_crore
FROM aum_by_fund_house
WINDOW by_size AS (PARTITION BY snapshot_date ORDER BY aum_crore DESC),
       by_date AS (PARTITION BY fund_house ORDER BY snapshot_date)
ORDER BY snapshot_date, market_rank, fund_house;

-- report: investor_segments
SELECT age_group,
       CASE WHEN annual_income_lakh < 5 THEN 'Low (<5L)'
            WHEN annual_income_lakh < 15 THEN 'Middle (5-15L)'
            WHEN annual_income_lakh < 30 THEN 'Upper-Middle (15-30L)'
            ELSE 'High (30L+)' END AS income_segment,
       count(DISTINCT investor_id) AS unique_investors, round(sum(amount_inr) / count(*)) AS avg_ticket_size,
       round(100BD * count_if(transaction_type = 'SIP') / count(*), 1) AS sip_pct,
       round(100BD * count_if(transaction_type = 'Lumpsum') / count(*), 1) AS lumpsum_pct
FROM investor_transactions
GROUP BY ALL
ORDER BY ALL NULLS LAST;

-- report: fund_fact_sheet
SELECT amfi_code, scheme_name, fund_house, category, sub_category, plan, benchmark, fund_manager, launch_date,
       expense_ratio_pct, exit_load_pct, risk_category, return_1yr_pct, return_3yr_pct, return_5yr_pct,
       benchmark_3yr_pct, return_3yr_pct - benchmark_3yr_pct AS alpha_3yr, beta, sharpe_ratio, sortino_ratio,
       max_drawdown_pct, aum_crore, morningstar_rating, risk_grade
FROM rated_fund
ORDER BY sharpe_ratio DESC, amfi_code;

-- report: state_distribution
SELECT state, city_tier, count(DISTINCT investor_id) AS unique_investors, count(*) AS total_transactions,
       round(sum(amount_inr) / 10000000, 2) AS total_inflow_crore,
       round(sum(amount_inr) / count(*)) AS avg_ticket_size
FROM investor_transactions
GROUP BY ALL
ORDER BY total_inflow_crore DESC, state NULLS LAST, city_tier NULLS LAST
LIMIT 20;

-- report: risk_return_quadrants
SELECT amfi_code, scheme_name, fund_house, category, std_dev_ann_pct AS risk_x_axis,
       return_3yr_pct AS return_y_axis, benchmark_3yr_pct AS benchmark_return, sharpe_ratio,
       if(return_y_axis > benchmark_return,
          if(risk_x_axis < 18, 'Efficient (High Return, Low Risk)', 'Outperformer (High Risk)'),
          if(risk_x_axis < 18, 'Underperformer (Low Risk)', 'Inefficient (Low Return, High Risk)')) AS quadrant_label
FROM scheme_performance
ORDER BY risk_x_axis NULLS LAST, amfi_code;

-- report: crowded_stocks
SELECT stock_symbol, stock_name, sector, count(DISTINCT amfi_code) AS fund_count,
       round(sum(weight_pct) / count(*), 2) AS avg_weight_pct, sum(market_value_cr) AS total_market_value_cr
FROM portfolio_holdings
GROUP BY ALL
HAVING fund_count >= 3
ORDER BY fund_count DESC, total_market_value_cr DESC, stock_symbol, stock_name, sector;

-- report: industry_snapshot
SELECT master.*, latest_industry_aum_crore, latest_monthly_sip_crore, orders.*
FROM (
    SELECT (SELECT struct(count(DISTINCT fund_house) AS total_amcs, count(*) AS total_schemes)
            FROM fund_master) AS master,
           (SELECT max_by(assets, snapshot_date)
            FROM (SELECT snapshot_date, sum(aum_crore) AS assets FROM aum_by_fund_house GROUP BY ALL))
               AS latest_industry_aum_crore,
           (SELECT max_by(sip_inflow_crore, report_month) FROM monthly_sip_inflows) AS latest_monthly_sip_crore,
           (SELECT struct(count(DISTINCT investor_id) AS total_unique_investors, count(*) AS total_transactions)
            FROM investor_transactions) AS orders
);

-- report: table_row_counts
SELECT 'fund_master' AS table_name, count(*) AS row_count FROM fund_master
UNION ALL SELECT 'nav_history', count(*) FROM nav_history
UNION ALL SELECT 'aum_by_fund_house', count(*) FROM aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows', count(*) FROM monthly_sip_inflows
UNION ALL SELECT 'category_inflows', count(*) FROM category_inflows
UNION ALL SELECT 'industry_folio_count', count(*) FROM industry_folio_count
UNION ALL SELECT 'scheme_performance', count(*) FROM scheme_performance
UNION ALL SELECT 'investor_transactions', count(*) FROM investor_transactions
UNION ALL SELECT 'portfolio_holdings', count(*) FROM portfolio_holdings
UNION ALL SELECT 'benchmark_indices', count(*) FROM benchmark_indices
ORDER BY row_count DESC, table_name;

-- report: funds_per_category
SELECT category, count(*) AS total_funds FROM fund_master GROUP BY ALL ORDER BY total_funds DESC, category;

-- report: funds_per_house
SELECT fund_house, count(*) AS total_funds FROM fund_master GROUP BY ALL ORDER BY total_funds DESC, fund_house;

-- report: top_by_1yr_return
SELECT * EXCEPT (source_file, as_of_date, created_at, batch_no)
FROM scheme_performance
ORDER BY return_1yr_pct DESC, amfi_code
LIMIT 10;

"""DuckDB statements of what the deterministic queries return.

Each statement reads views named like the raw tables (``card_transactions``,
``card_users``, ``mcc_codes``, ``loan_requests``) and restates a query's
definition directly: windows over whole tables, dense month grids, exact
quantiles. They are independent checks of the distributed Spark plans, not
a second implementation to run at scale.
"""

from __future__ import annotations

DISTRESS = "6010, 6011, 6051, 7321, 5933"
GAMBLING = "7995, 7801"
WANTS = "5812, 5814, 7996, 7832, 5813, 7011, 4722"

# Parsed raw rows, valid (cleaned) transactions, cleaned users, active users.
BASE = f"""
parsed AS (
  SELECT *,
    coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
             timezone('UTC', try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')),
             timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S%z'))) AS ts,
    TRY_CAST(replace(amount, '$', '') AS DECIMAL(18,2)) AS amt
  FROM card_transactions
),
txns AS (
  SELECT txn_id, client_id, card_id, ts AS transaction_time,
         coalesce(amt, 0::DECIMAL(18,2)) AS amount, amt IS NOT NULL AS amount_parsed,
         mcc, merchant_id, timezone('UTC', ingested_at) AS ingested_at,
         use_chip, merchant_state, errors
  FROM parsed WHERE date IS NULL OR ts IS NOT NULL
),
users AS (
  SELECT id AS client_id, current_age,
    TRY_CAST(replace(yearly_income, '$', '') AS DECIMAL(18,2)) AS yearly_income,
    TRY_CAST(replace(per_capita_income, '$', '') AS DECIMAL(18,2)) AS per_capita_income,
    TRY_CAST(replace(total_debt, '$', '') AS DECIMAL(18,2)) AS total_debt,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude
  FROM card_users
),
active AS (SELECT * FROM users WHERE client_id IN (SELECT client_id FROM txns)),
medians AS (
  SELECT quantile_cont(yearly_income::DOUBLE, 0.5) AS yim, quantile_cont(per_capita_income::DOUBLE, 0.5) AS pcm
  FROM active
),
prepared AS (
  SELECT client_id, current_age, coalesce(yearly_income::DOUBLE, yim) AS yearly_income,
         coalesce(per_capita_income::DOUBLE, pcm) AS per_capita_income,
         coalesce(total_debt::DOUBLE, 0.0) AS total_debt, latitude, longitude
  FROM active, medians
),
active_txns AS (SELECT * FROM txns WHERE client_id IN (SELECT client_id FROM active))
"""

# Raw per-user values over all active users as one cohort.
RAW = BASE + f""",
agg AS (
  SELECT client_id, sum(amount) AS s, count(*) AS n, max(amount) AS mx,
         min(transaction_time) AS t0, max(transaction_time) AS t1,
         count(*) FILTER (WHERE mcc IN ({DISTRESS})) AS distress,
         sum(amount) FILTER (WHERE mcc IN ({GAMBLING})) AS gamb,
         sum(amount) FILTER (WHERE mcc IN ({WANTS})) AS wants
  FROM active_txns GROUP BY client_id
),
axis AS (SELECT DISTINCT date_trunc('month', transaction_time)::DATE AS month FROM active_txns WHERE transaction_time IS NOT NULL),
ms AS (
  SELECT client_id, date_trunc('month', transaction_time)::DATE AS month, sum(amount) AS spend
  FROM active_txns WHERE transaction_time IS NOT NULL GROUP BY ALL
),
dense AS (
  SELECT a.client_id, x.month, coalesce(ms.spend, 0) AS spend
  FROM active a CROSS JOIN axis x LEFT JOIN ms ON ms.client_id = a.client_id AND ms.month = x.month
),
cv AS (
  SELECT client_id, count(*) AS m, sum(spend) AS sx, sum(spend * spend) AS sxx,
    count(*) FILTER (spend <> 0) AS spent FROM dense GROUP BY client_id
),
cv2 AS (
  SELECT client_id,
    CASE WHEN m > 1 AND spent = 1 THEN sign(sx) * sqrt(m)
    WHEN m > 1 THEN
      sqrt(greatest((m * sxx - sx * sx)::DOUBLE, 0.0) / (m * (m - 1))::DOUBLE)
      / (CASE WHEN sx = 0 THEN 1e-6 ELSE sx::DOUBLE / m END)
    END AS spending_cv
  FROM cv
),
gaps AS (
  SELECT client_id, transaction_time,
    floor((epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER (PARTITION BY client_id ORDER BY transaction_time))) / 86400000000)::BIGINT AS gap_days
  FROM active_txns WHERE transaction_time IS NOT NULL
),
reg AS (SELECT client_id, avg(gap_days) AS txn_regularity_days FROM gaps GROUP BY client_id),
latest AS (SELECT max(transaction_time) AS l FROM active_txns),
raw AS (
  SELECT p.client_id, p.current_age, p.yearly_income, p.total_debt,
    agg.s::DOUBLE AS txn_sum, agg.s::DOUBLE / agg.n AS txn_mean, agg.n AS txn_count, agg.mx::DOUBLE AS txn_max,
    cv2.spending_cv, reg.txn_regularity_days,
    floor((epoch_us(latest.l) - epoch_us(agg.t1)) / 86400000000)::BIGINT AS days_since_last_txn,
    floor((epoch_us(agg.t1) - epoch_us(agg.t0)) / 86400000000)::BIGINT AS activity_days,
    floor((epoch_us(agg.t1) - epoch_us(agg.t0)) / 86400000000) / 365.25 AS activity_years,
    agg.distress AS distress_txn_count,
    coalesce(agg.gamb::DOUBLE / CASE WHEN agg.s = 0 THEN 1e-6 ELSE agg.s::DOUBLE END, 0.0) AS gambling_spend_ratio,
    agg.wants::DOUBLE / CASE WHEN agg.s = 0 THEN 1e-6 ELSE agg.s::DOUBLE END AS wants_spend_ratio,
    p.total_debt / (p.yearly_income + 1e-6) AS dti_ratio
  FROM prepared p JOIN agg USING (client_id) JOIN cv2 USING (client_id)
  LEFT JOIN reg USING (client_id) CROSS JOIN latest
),
raw2 AS (
  SELECT *,
    (yearly_income * activity_years - txn_sum) / (yearly_income * activity_years + 1e-6) AS estimated_savings_rate,
    CASE WHEN total_debt = 0 THEN 1 ELSE 0 END AS is_debt_free,
    coalesce(greatest(0.0, 30.0 - current_age) + 1.5 * greatest(0.0, current_age - 60.0), 0.0)::DOUBLE AS age_risk
  FROM raw
),
raw3 AS (
  SELECT *, CASE WHEN estimated_savings_rate > 0.25 THEN 1 ELSE 0 END AS high_savings_behavior FROM raw2
)
"""


def _pct(alias: str, expr: str) -> str:
    return f"""{alias} AS (
  SELECT client_id, (rank() OVER (ORDER BY v) - 1 + (count(*) OVER (PARTITION BY v) + 1) / 2.0)
                    / count(*) OVER () AS r
  FROM (SELECT client_id, {expr} AS v FROM raw3) WHERE v IS NOT NULL
)"""


RANKED = RAW + ",\n" + ",\n".join(
    [
        _pct("r_cv", "round(spending_cv, 9)"),
        _pct("r_w", "round(wants_spend_ratio, 9)"),
        _pct("r_i", "yearly_income"),
        _pct("r_d", "total_debt"),
    ]
) + """,
ranked AS (
  SELECT raw3.*, r_i.r AS income_pct_rank, r_d.r AS debt_pct_rank,
    coalesce(1 - (r_cv.r + r_w.r) / 2, 0.0) AS financial_discipline_score,
    r_i.r - r_d.r AS financial_cushion,
    age_risk / (r_i.r - r_d.r + 1) AS age_cushion_interaction
  FROM raw3 LEFT JOIN r_cv USING (client_id) LEFT JOIN r_w USING (client_id)
  LEFT JOIN r_i USING (client_id) LEFT JOIN r_d USING (client_id)
)
"""

_LOGGED = ("txn_sum", "txn_mean", "txn_max", "dti_ratio", "spending_cv")
_CLIPPED = ("financial_discipline_score", "age_cushion_interaction", "txn_regularity_days")
_FEATURES = (
    "txn_sum", "txn_mean", "txn_count", "txn_max", "spending_cv", "txn_regularity_days", "days_since_last_txn",
    "dti_ratio", "estimated_savings_rate", "distress_txn_count", "gambling_spend_ratio", "is_debt_free",
    "high_savings_behavior", "financial_discipline_score", "age_cushion_interaction",
)


def _final_expr(c: str) -> str:
    x = f"f.{c}"
    if c in _LOGGED:
        x = f"CASE WHEN {x} > -1 THEN ln(1 + {x}) ELSE 0.0 END"
    if c in _CLIPPED:
        x = f"least(greatest({x}, q.{c}_lo), q.{c}_hi)"
    return f"{x} AS {c}"


FINAL = RANKED + ",\nfilled AS (\n  SELECT client_id, " + ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in _FEATURES
) + "\n  FROM ranked\n),\nq AS (\n  SELECT " + ", ".join(
    f"quantile_cont({c}, 0.01) AS {c}_lo, quantile_cont({c}, 0.99) AS {c}_hi" for c in _CLIPPED
) + "\n  FROM filled\n),\nfinal AS (\n  SELECT f.client_id, " + ", ".join(_final_expr(c) for c in _FEATURES) + (
    "\n  FROM filled f CROSS JOIN q\n)\n"
)


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()


SQL_STATEMENTS: dict[str, str] = {
    "txn_aggregates": _with(RAW, "SELECT client_id, txn_sum, txn_mean, txn_count, txn_max FROM raw3"),
    "monthly_spend": _with(
        BASE,
        """SELECT client_id, date_trunc('month', transaction_time)::DATE AS month,
                  sum(amount)::DECIMAL(28,2) AS spend, count(*) AS txn_count
           FROM active_txns WHERE transaction_time IS NOT NULL GROUP BY ALL""",
    ),
    "monthly_spend_dense": _with(RAW, "SELECT client_id, month, spend::DECIMAL(28,2) AS spend FROM dense"),
    "spending_cv": _with(RAW, "SELECT client_id, spending_cv FROM raw3"),
    "transaction_gaps": _with(RAW, "SELECT client_id, transaction_time, gap_days FROM gaps"),
    "txn_regularity_days": _with(RAW, "SELECT client_id, txn_regularity_days FROM raw3"),
    "days_since_last_txn": _with(RAW, "SELECT client_id, days_since_last_txn FROM raw3"),
    "activity_years": _with(RAW, "SELECT client_id, activity_days, activity_years FROM raw3"),
    "category_spend_features": _with(
        RAW, "SELECT client_id, distress_txn_count, gambling_spend_ratio, wants_spend_ratio FROM raw3"
    ),
    "debt_and_savings_features": _with(
        RAW, "SELECT client_id, dti_ratio, estimated_savings_rate, is_debt_free, high_savings_behavior FROM raw3"
    ),
    "income_debt_percentile_ranks": _with(
        RANKED, "SELECT client_id, income_pct_rank, debt_pct_rank, financial_cushion FROM ranked"
    ),
    "financial_discipline_score": _with(RANKED, "SELECT client_id, financial_discipline_score FROM ranked"),
    "age_cushion_interaction": _with(RANKED, "SELECT client_id, age_risk, age_cushion_interaction FROM ranked"),
    "feature_quantiles": _with(
        RANKED,
        """, f AS (SELECT coalesce(financial_discipline_score, 0) AS d, coalesce(age_cushion_interaction, 0) AS a,
                         coalesce(txn_regularity_days, 0) AS g FROM ranked)
           SELECT * FROM (
             SELECT 'financial_discipline_score' AS feature, 0.01::DOUBLE AS prob, quantile_cont(d, 0.01) AS value FROM f
             UNION ALL SELECT 'financial_discipline_score', 0.99, quantile_cont(d, 0.99) FROM f
             UNION ALL SELECT 'age_cushion_interaction', 0.01, quantile_cont(a, 0.01) FROM f
             UNION ALL SELECT 'age_cushion_interaction', 0.99, quantile_cont(a, 0.99) FROM f
             UNION ALL SELECT 'txn_regularity_days', 0.01, quantile_cont(g, 0.01) FROM f
             UNION ALL SELECT 'txn_regularity_days', 0.99, quantile_cont(g, 0.99) FROM f)""",
    ).replace("\n, f AS", ",\nf AS"),
    "behavioral_features_one_cohort": _with(FINAL, "SELECT * FROM final"),
    "incremental_feature_refresh": _with(FINAL, "SELECT * FROM final"),
    "readme_extra_features": _with(
        FINAL,
        """SELECT client_id, CASE WHEN distress_txn_count > 0 THEN 1 ELSE 0 END AS high_risk_behavior_flag,
                  estimated_savings_rate * financial_discipline_score AS savings_x_discipline FROM final""",
    ),
    "risk_discounts": _with(
        FINAL,
        """, d AS (
             SELECT client_id,
               (CASE WHEN is_debt_free = 1 THEN 0.40::DOUBLE ELSE 0.0 END)
               + (CASE WHEN high_savings_behavior = 1 THEN 0.25::DOUBLE ELSE 0.0 END)
               + (CASE WHEN financial_discipline_score >= (SELECT quantile_cont(financial_discipline_score, 0.75) FROM final)
                       THEN 0.15::DOUBLE ELSE 0.0 END) AS discount,
               nullif(concat_ws(', ',
                 CASE WHEN is_debt_free = 1 THEN 'Debt-Free' END,
                 CASE WHEN high_savings_behavior = 1 THEN 'High Savings' END,
                 CASE WHEN financial_discipline_score >= (SELECT quantile_cont(financial_discipline_score, 0.75) FROM final)
                      THEN 'High Discipline' END), '') AS reasons
             FROM final)
           SELECT client_id, discount, least(discount, 0.75) AS capped_discount, reasons FROM d""",
    ).replace("\n, d AS", ",\nd AS"),
    "unstable_spenders": _with(
        RAW,
        """SELECT * FROM (
             SELECT (row_number() OVER (ORDER BY round(spending_cv, 9) DESC, client_id))::INT AS rank,
                    client_id, txn_count, spending_cv, dti_ratio
             FROM raw3 WHERE spending_cv IS NOT NULL) WHERE rank <= 100""",
    ),
    "active_users": _with(BASE, "SELECT client_id FROM active"),
    "impute_income_medians": _with(
        BASE, "SELECT yim AS yearly_income_median, pcm AS per_capita_income_median FROM medians"
    ),
    "prepare_users": _with(BASE, "SELECT * FROM prepared"),
    "ingest_users": _with(BASE, "SELECT * FROM users"),
    "load_mcc_dictionary": "SELECT CAST(code AS INTEGER) AS mcc, description AS mcc_description FROM mcc_codes",
    "ingest_transactions": _with(
        BASE,
        """SELECT txn_id, client_id, card_id, transaction_time, amount, amount_parsed, mcc, merchant_id, ingested_at
           FROM txns""",
    ),
    "enrich_transactions": _with(
        BASE,
        """SELECT t.txn_id, t.client_id, t.transaction_time, t.amount, t.mcc, m.description AS mcc_description
           FROM txns t LEFT JOIN mcc_codes m ON t.mcc = CAST(m.code AS INTEGER)""",
    ),
    "duplicate_transactions": """
        SELECT txn_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
        FROM (SELECT *, count(*) AS n FROM card_transactions GROUP BY ALL)
        GROUP BY txn_id HAVING sum(n) >= 2""",
    "profile_summary": _with(
        BASE,
        """SELECT client_id, current_age,
                  '$' || format('{:,}', round_even(coalesce(yearly_income, 0), 0)::BIGINT) AS income_text,
                  '$' || format('{:,}', round_even(coalesce(total_debt, 0), 0)::BIGINT) AS debt_text,
                  coalesce(printf('%.2f', latitude), 'nan') || ', ' || coalesce(printf('%.2f', longitude), 'nan') AS coordinates_text
           FROM users""",
    ),
}

# Streams end in the same tables as their batch counterparts.
SQL_STATEMENTS["stream_ingest_transactions"] = SQL_STATEMENTS["ingest_transactions"]
SQL_STATEMENTS["stream_monthly_spend"] = _with(
    BASE,
    """SELECT client_id, date_trunc('month', transaction_time)::DATE AS month,
              sum(amount)::DECIMAL(28,2) AS spend, count(*) AS txn_count
       FROM txns WHERE transaction_time IS NOT NULL GROUP BY ALL""",
)
SQL_STATEMENTS["stream_client_totals"] = _with(
    BASE,
    """SELECT client_id, count(*) AS txn_count, sum(amount)::DECIMAL(28,2) AS txn_sum,
              max(amount) AS txn_max, max(transaction_time) AS last_time
       FROM txns GROUP BY client_id""",
)
_DEDUPED = """
deduped_raw AS (SELECT DISTINCT * FROM card_transactions),
dparsed AS (
  SELECT *,
    coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
             timezone('UTC', try_strptime(date, '%Y-%m-%dT%H:%M:%S%z')),
             timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S%z'))) AS ts,
    TRY_CAST(replace(amount, '$', '') AS DECIMAL(18,2)) AS amt
  FROM deduped_raw
)
"""
SQL_STATEMENTS["stream_dedupe_transactions"] = _with(
    _DEDUPED,
    """SELECT txn_id, client_id, card_id, ts AS transaction_time, coalesce(amt, 0::DECIMAL(18,2)) AS amount,
              amt IS NOT NULL AS amount_parsed, mcc, merchant_id, timezone('UTC', ingested_at) AS ingested_at
       FROM dparsed WHERE date IS NULL OR ts IS NOT NULL""",
)
COUNTED_COPIES = _DEDUPED.replace(
    "deduped_raw AS (SELECT DISTINCT * FROM card_transactions)",
    "deduped_raw AS (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)",
)
SQL_STATEMENTS["dedupe_transactions"] = _with(
    COUNTED_COPIES,
    """SELECT txn_id, client_id, card_id, ts AS transaction_time, coalesce(amt, 0::DECIMAL(18,2)) AS amount,
              amt IS NOT NULL AS amount_parsed, mcc, merchant_id, timezone('UTC', ingested_at) AS ingested_at, copies
       FROM dparsed WHERE date IS NULL OR ts IS NOT NULL""",
)

"""DuckDB reference SQL for the address and spend queries."""

from coinwake.plans.common_sql import CATEGORY, FIRST_RECORDS, floor_to_window, satoshi

_ENTRIES = f"""(
    SELECT tx_index, rec_id, event_time, incoming, entry.addr, {satoshi("entry.value")} AS satoshi
    FROM (
        SELECT tx_index, rec_id, event_time, true AS incoming, unnest(outs) AS entry FROM {FIRST_RECORDS}
        UNION ALL
        SELECT tx_index, rec_id, event_time, false, unnest(inputs).prev_out FROM {FIRST_RECORDS}
    ) WHERE entry.addr != 'null')"""

ADDRESS_TOTALS = f"""
SELECT addr, count(*) FILTER (incoming) AS receipts, count(*) FILTER (NOT incoming) AS spends,
    sum(if(incoming, satoshi, 0))::BIGINT AS received_satoshi, sum(if(incoming, 0, satoshi))::BIGINT AS sent_satoshi,
    count(DISTINCT tx_index) AS transactions, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {_ENTRIES} GROUP BY 1"""

RUNNING_BALANCES = f"""
SELECT addr, tx_index, event_time, sum(if(incoming, satoshi, -satoshi))::BIGINT AS change_satoshi,
    (sum(change_satoshi) OVER (PARTITION BY addr ORDER BY event_time, rec_id))::BIGINT AS balance_satoshi
FROM {_ENTRIES} GROUP BY addr, tx_index, event_time, rec_id"""

ADDRESS_COHORTS = f"""
WITH seen AS (SELECT DISTINCT addr, tx_index, {floor_to_window(3600)} AS window_start FROM {_ENTRIES})
SELECT cohort_start, window_start, count(DISTINCT addr) AS addresses, count(*) AS appearances
FROM seen JOIN (SELECT addr, min(window_start) AS cohort_start FROM seen GROUP BY 1) USING (addr) GROUP BY 1, 2"""

NET_TRANSFERS = f"""
WITH paid AS (
    SELECT tx_index, sum({satoshi("made.value")}) AS paid
    FROM (SELECT tx_index, unnest(outs) AS made FROM {FIRST_RECORDS}) GROUP BY 1
), returned AS (
    SELECT tx_index, sum(satoshi) AS returned FROM {_ENTRIES}
    SEMI JOIN (SELECT tx_index, addr FROM {_ENTRIES} WHERE NOT incoming) USING (tx_index, addr)
    WHERE incoming GROUP BY 1
), amounts AS (
    SELECT tx_index, coalesce(returned, 0)::BIGINT AS change_satoshi,
        coalesce(paid, 0)::BIGINT - change_satoshi AS net_satoshi, {CATEGORY} AS category
    FROM {FIRST_RECORDS} LEFT JOIN paid USING (tx_index) LEFT JOIN returned USING (tx_index)
)
SELECT * EXCLUDE (total_input), {CATEGORY} AS net_category
FROM (SELECT *, net_satoshi / 1e8 AS total_input FROM amounts)"""

COIN_AGES = f"""
WITH aged AS (
    SELECT spend.event_time, {satoshi("used.value")} AS amount,
        greatest(epoch_us(spend.event_time) - epoch_us(origin.event_time), 0) / 1e6 AS age
    FROM (SELECT event_time, unnest(inputs).prev_out AS used FROM {FIRST_RECORDS}) AS spend
    JOIN {FIRST_RECORDS} AS origin ON origin.tx_index = used.tx_index
)
SELECT {floor_to_window(3600)} AS window_start, list_max([b FOR b IN [0, 60, 600, 3600, 21600, 86400] IF b <= age]) AS min_age,
    count(*) AS inputs, sum(amount)::BIGINT AS satoshi, sum(amount * age) / 1e8 / 86400 AS coin_days
FROM aged GROUP BY 1, 2"""

UNSPENT_OUTPUTS = f"""
SELECT o.tx_index, pos, made.n, made.addr, made.value AS amount, event_time
FROM (SELECT *, unnest(outs) AS made, (generate_subscripts(outs, 1) - 1)::INT AS pos FROM {FIRST_RECORDS}) AS o
ANTI JOIN (SELECT unnest(inputs).prev_out AS used FROM {FIRST_RECORDS})
    ON used.tx_index = o.tx_index AND used.n = made.n
WHERE made IS NOT NULL"""

DOUBLE_SPENDS = """
WITH claims AS (
    SELECT used.tx_index AS prev_tx_index, used.n AS prev_n, tx_index AS spender, min(event_time) AS claimed
    FROM (SELECT tx_index, event_time, unnest(inputs).prev_out AS used FROM tx_records) GROUP BY 1, 2, 3
)
SELECT prev_tx_index, prev_n, count(*) AS spenders, list(spender ORDER BY claimed, spender)[1] AS first_tx_index,
    list(spender ORDER BY claimed, spender)[2] AS second_tx_index, list(claimed ORDER BY claimed)[2] AS conflict_time
FROM claims WHERE prev_tx_index IS NOT NULL AND prev_n IS NOT NULL AND spender IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

CATEGORY_FLOWS = f"""
WITH firsts AS (SELECT tx_index, inputs, coalesce({CATEGORY}, 0) AS category FROM {FIRST_RECORDS})
SELECT coalesce(origin.category, 0) AS from_category, spend.category AS to_category, count(*) AS flows,
    sum({satoshi("used.value")})::BIGINT AS satoshi
FROM (SELECT category, unnest(inputs).prev_out AS used FROM firsts) AS spend
LEFT JOIN firsts AS origin ON origin.tx_index = used.tx_index WHERE used IS NOT NULL GROUP BY 1, 2"""

TRACED_FUNDS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT tx_index AS child, unnest(inputs).prev_out.tx_index AS parent FROM {FIRST_RECORDS}
), reached(tx_index, hops, source_tx_index) USING KEY (tx_index) AS (
    SELECT tx_index, 0, tx_index FROM {FIRST_RECORDS} WHERE total_input >= 1000 AND NOT isnan(total_input)
    UNION ALL
    SELECT child, min(hops) + 1, min(source_tx_index) FROM reached JOIN steps ON parent = tx_index
    WHERE child NOT IN (SELECT tx_index FROM recurring.reached) GROUP BY child
)
SELECT * FROM reached"""

SINGLE_INPUT_CHAINS = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT tx_index AS child, inputs[1].prev_out.tx_index AS parent FROM {FIRST_RECORDS}
    WHERE len(inputs) = 1 AND parent IN (SELECT tx_index FROM tx_records)
), chains AS (
    SELECT child AS tx_index, parent AS root_tx_index, 1::BIGINT AS depth
    FROM steps WHERE parent NOT IN (SELECT child FROM steps)
    UNION ALL
    SELECT child, root_tx_index, depth + 1 FROM chains JOIN steps ON parent = tx_index
)
SELECT *, count(*) OVER (PARTITION BY root_tx_index) AS chain_size FROM chains"""

OWNER_CLUSTERS = f"""
WITH RECURSIVE signers AS MATERIALIZED (
    SELECT DISTINCT tx_index, addr FROM {_ENTRIES} WHERE NOT incoming
), labels(addr, cluster_addr) USING KEY (addr) AS (
    SELECT DISTINCT addr, addr FROM signers
    UNION ALL
    SELECT other.addr, min(changed.cluster_addr)
    FROM labels AS changed JOIN signers AS own USING (addr) JOIN signers AS other USING (tx_index)
    JOIN recurring.labels AS known ON known.addr = other.addr
    WHERE changed.cluster_addr < known.cluster_addr GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY cluster_addr) AS cluster_size FROM labels"""

FLOW_RANKS = f"""
WITH RECURSIVE entries AS MATERIALIZED (SELECT DISTINCT tx_index, addr, incoming FROM {_ENTRIES}),
receipts AS MATERIALIZED (
    SELECT tx_index, addr, count(*) OVER (PARTITION BY tx_index) AS shares FROM entries WHERE incoming
), spends AS MATERIALIZED (
    SELECT tx_index, addr, count(*) OVER (PARTITION BY addr) AS payments
    FROM entries WHERE NOT incoming AND tx_index IN (SELECT tx_index FROM receipts)
), ranks AS (
    SELECT 0 AS step, addr, count(*) OVER () AS size, 1 / size AS score FROM (SELECT DISTINCT addr FROM entries)
    UNION ALL
    SELECT step + 1, addr, size,
        0.15 / size + 0.85 * (coalesce(inflow, 0) + sum(if(pays, 0, score)) OVER () / size)
    FROM ranks LEFT JOIN (SELECT DISTINCT addr, true AS pays FROM spends) USING (addr)
    LEFT JOIN (
        SELECT addr, sum(carried / shares) AS inflow FROM receipts JOIN (
            SELECT tx_index, sum(score / payments) AS carried FROM spends JOIN ranks USING (addr) GROUP BY 1
        ) USING (tx_index) GROUP BY 1
    ) USING (addr)
    WHERE step < 20
)
SELECT addr, score FROM ranks WHERE step = 20"""

VERIFIED_INPUTS = f"""
WITH firsts AS MATERIALIZED {FIRST_RECORDS}, made AS (
    SELECT tx_index, unnest(outs) AS output, generate_subscripts(outs, 1) AS pos FROM firsts
), sources AS (
    SELECT tx_index, output.n, first(output.value ORDER BY pos) AS value FROM made GROUP BY 1, 2
), spent AS (
    SELECT tx_index, unnest(inputs).prev_out AS claim, generate_subscripts(inputs, 1) AS pos FROM firsts
), findings AS (
    SELECT spent.tx_index, count(s.value) AS traced,
        count(s.value) FILTER (s.value IS DISTINCT FROM claim.value) AS mismatched,
        list(coalesce(s.value, claim.value) ORDER BY pos) AS terms
    FROM spent LEFT JOIN sources AS s ON s.tx_index = claim.tx_index AND s.n = claim.n AND isfinite(s.value) GROUP BY 1
)
SELECT tx_index, coalesce(traced, 0) AS traced, coalesce(mismatched, 0) AS mismatched, total_input,
    if(inputs IS NULL, NULL, list_reduce([0::DOUBLE] || coalesce(terms, []), lambda a, b: a + b)) AS checked_input,
    {CATEGORY} AS stored_category, {CATEGORY.replace("total_input", "checked_input")} AS checked_category
FROM firsts LEFT JOIN findings USING (tx_index)"""

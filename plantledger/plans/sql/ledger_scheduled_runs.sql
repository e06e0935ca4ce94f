-- A row begins in the opening ledger or with its id's first offer. If it begins with a version
-- time, it ends as the earliest offer of the newest version that is later than that.
WITH seen AS (
    SELECT * FROM (
        SELECT *, unnest([TIMESTAMPTZ '2025-07-01 00:00:00Z', TIMESTAMPTZ '2025-08-01 00:00:00Z',
            TIMESTAMPTZ '2025-09-01 00:00:00Z', TIMESTAMPTZ '2025-10-02 00:00:00Z']) AS run_time
        FROM accepted_messages
    )
    WHERE df_bq_update_ts < run_time OR run_time = TIMESTAMPTZ '2025-10-02 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY run_time, file_id, txn_last_update_timestamp,
            prefix, base, suffix, control, rule
        ORDER BY df_bq_update_ts DESC, id DESC
    ) = 1
), offers AS (
    SELECT id, txn_last_update_timestamp, quantity AS txn_qty, price AS ep_cost_amt,
        run_time AS ledger_updt_ts
    FROM seen
    QUALIFY row_number() OVER (
        PARTITION BY run_time, id ORDER BY txn_last_update_timestamp DESC, df_bq_update_ts DESC
    ) = 1
), beginnings AS (
    SELECT id, txn_last_update_timestamp, txn_qty, ep_cost_amt, ledger_updt_ts FROM txn_ledger
    UNION ALL
    (SELECT DISTINCT ON (id) * FROM offers ANTI JOIN txn_ledger USING (id) ORDER BY ledger_updt_ts)
), best AS (
    SELECT DISTINCT ON (id) * FROM offers ORDER BY txn_last_update_timestamp DESC, ledger_updt_ts
)
SELECT best.* FROM beginnings b
JOIN best ON best.id = b.id AND best.txn_last_update_timestamp > b.txn_last_update_timestamp
UNION ALL
SELECT * FROM beginnings b
ANTI JOIN best ON best.id = b.id AND best.txn_last_update_timestamp > b.txn_last_update_timestamp

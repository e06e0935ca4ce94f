-- What a load offers to the ledger: the newest event of each id.
SELECT * FROM last_deliveries
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY txn_last_update_timestamp DESC, df_bq_update_ts DESC
) = 1

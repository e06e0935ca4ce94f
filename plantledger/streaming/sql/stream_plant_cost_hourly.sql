SELECT booked_plant AS plant,
    timezone('UTC', date_trunc('hour', timezone('UTC', txn_last_update_timestamp))) AS hour_start,
    count(*) AS txns, count(*) - count(price_usd * quantity) AS unpriced,
    ifnull(sum(price_usd * quantity), 0) AS cost_usd
FROM newest_messages WHERE txn_last_update_timestamp IS NOT NULL
GROUP BY 1, 2

-- The customer dimension with valid_to as a time.
-- uses: customer_snapshots, next_snapshot_times
SELECT md5(this.customer_id || '_' || coalesce(this.valid_from::VARCHAR, '')) AS customer_sk,
       this.*,
       coalesce(next_updated_at, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       next_updated_at IS NULL AS is_current
FROM customer_snapshots AS this
JOIN next_snapshot_times AS times
  ON times.customer_id = this.customer_id AND times.valid_from IS NOT DISTINCT FROM this.valid_from

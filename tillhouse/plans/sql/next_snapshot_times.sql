-- uses: customer_snapshots
SELECT this.customer_id, this.valid_from, min(later.valid_from) AS next_updated_at
FROM customer_snapshots AS this
LEFT JOIN customer_snapshots AS later
       ON later.customer_id = this.customer_id AND later.valid_from > this.valid_from
GROUP BY ALL

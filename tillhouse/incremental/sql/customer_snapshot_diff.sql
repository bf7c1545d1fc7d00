-- uses: listed_customers
WITH loads AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS next_load
    FROM (SELECT DISTINCT load_date FROM raw_customers)
), profiles AS (
    SELECT load_date, next_load, customer_id,
           [first_name, last_name, email, customer_tier, city] AS profile
    FROM listed_customers JOIN loads USING (load_date)
), compared AS (
    SELECT coalesce(this.load_date, past.next_load) AS load_date,
           coalesce(this.customer_id, past.customer_id) AS customer_id,
           coalesce(this.profile, past.profile) AS profile,
           CASE WHEN past.profile IS NULL THEN 'insert' WHEN this.profile IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           list_filter(['first_name', 'last_name', 'email', 'customer_tier', 'city'],
                       lambda name, i: this.profile[i] IS DISTINCT FROM past.profile[i]) AS differing
    FROM profiles AS this
    FULL JOIN profiles AS past
           ON past.customer_id = this.customer_id AND past.next_load = this.load_date
    WHERE this.profile IS DISTINCT FROM past.profile
)
SELECT load_date, customer_id, change,
       if(change = 'update', array_to_string(differing, ','), NULL) AS changed_columns,
       profile[1] AS first_name, profile[2] AS last_name, profile[3] AS email,
       profile[4] AS customer_tier, profile[5] AS city
FROM compared
WHERE load_date IS NOT NULL

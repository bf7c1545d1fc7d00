"""Sales, customer and traffic reports, implemented as transformations of the shop's models.

Parameters are named after their input model: `stg_orders` has one row per order per load, while
`orders` and `views` are deduplicated across loads (see `tillhouse.plans.current`).
"""

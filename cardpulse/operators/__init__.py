"""DataFrame-to-DataFrame transformations, independent of input paths and stored tables.

Per-customer operators work at the ``(customer_id, score_date)`` grain, so one plan can score a single
date or a whole history.
"""

"""Rule tuning and challenger models based on campaign outcomes.

Work that scales with data volume runs in Spark. Only fixed-size results are collected to the driver: sums, counts
per candidate or model parameters.
"""

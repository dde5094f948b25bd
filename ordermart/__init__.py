"""ordermart: a retail order mart built as Spark DataFrame jobs.

Raw feeds (orders, customer workbook rows, product price list) are landed,
cleaned into customer, contact and product dimensions, joined into an
order-line fact and summarised into profit reports and data-quality checks.
Every job is a function from DataFrames to a DataFrame, so Catalyst sees
the whole plan and prunes, pushes down and shares shuffles across it.
"""

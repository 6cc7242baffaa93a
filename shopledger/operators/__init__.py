"""DataFrame -> DataFrame jobs, grouped by business area.

reports    sales and profit reports over a period
catalog    listings, search, form validation and catalog changes
inventory  stock bands, restocking and ordered stock adjustments
carts      till cart replay, totals, shortfalls and checkout
orders     order-service intake and receipts
quality    table rule checks, seeding and line cleaning
sketches   approximate aggregates for very large histories
forecast   demand forecast per product and day
"""

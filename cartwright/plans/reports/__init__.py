"""Business reports on orders, sales, products and payments.

Reports do not filter on order status, so cancelled orders are included. String comparisons are
exact, and days, months and years are computed in UTC.
"""

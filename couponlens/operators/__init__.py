"""DataFrame-to-DataFrame operators of the coupon jobs."""

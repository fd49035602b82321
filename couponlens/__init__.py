"""couponlens: Spark jobs for coupon and promotion logs.

Reads online, offline and scoring coupon logs; counts redemptions per
coupon; profiles and ranks merchants by coupon use; shows when in the month
coupons are redeemed; and trains, evaluates and applies a model of
redemption within 15 days of receipt.
"""

__version__ = "0.1.0"

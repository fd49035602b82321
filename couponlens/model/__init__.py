"""The 15-day coupon redemption model: features, splits, fitting, scoring, AUC."""

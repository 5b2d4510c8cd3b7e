"""Default job arguments. Dates are fixed so that reruns are reproducible."""

FIRST_DAY = "2025-01-25"
REPORT_DAY = "2025-02-28"
AGE_DATE = REPORT_DAY
SHOP_TIMEZONE = "+08:00"
PERIOD_DAYS = (1, 7, 30)
KEYWORD = "zuvano 手机"
TRAINING_CUTOFF = "2025-02-22"
FORECAST_START = "2025-02-21"
ROUTE_CHANGE_DAY = "2025-03-04"
ROUTES_ADDED = (("payment_info", "fact"),)
ROUTES_REMOVED = (("coupon_use", "fact"),)

"""Business thresholds and sizes used across the package.

Every operator takes these as keyword arguments; the values here are the
defaults of the fleet dashboard and report.
"""

# Speed (km/h) under which an event is flagged as delayed.
DELAY_SPEED_KMH = 15.0
# Speed (km/h) under which an event counts as a slow event.
SLOW_SPEED_KMH = 10.0
# Speed (km/h) above which an event counts as speeding.
SPEEDING_KMH = 80.0
# Speed (km/h) above which a vehicle counts as exceeding the hard limit.
HARD_LIMIT_KMH = 100.0
# Fixed remaining distance (km) used for the arrival estimate.
ETA_DISTANCE_KM = 25.0

# Labels of the delay flag, as shown to people.
DELAYED_LABEL = "Delayed"
ON_SCHEDULE_LABEL = "On Schedule"
# Labels of the live delay distribution.
LIVE_DELAYED_LABEL = "Delayed"
LIVE_ON_TIME_LABEL = "On Time"
# Value of the data_type column of every enriched event.
DATA_TYPE = "gps_update"

# Event-time windows.
WINDOW_DURATION = "5 minutes"
WATERMARK_DELAY = "10 minutes"

# Live view sizes.
RECENT_EVENTS = 1000
LATEST_EVENTS = 20
VEHICLE_TABLE_ROWS = 10
HISTOGRAM_BINS = 20
LIVE_TRIGGER = "3 seconds"

# Accuracy of approximate medians: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10000
# Relative standard error of approximate distinct counts.
DISTINCT_RSD = 0.02

# Status of an event that ends a delivery, compared exactly.
DELIVERED_STATUS = "delivered"
EARTH_RADIUS_KM = 6371.0

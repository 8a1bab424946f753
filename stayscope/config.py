"""Defaults that define the study: markets, the autumn season and thresholds.

Every operator takes these as parameters; the values here are the defaults.
"""

import datetime as _dt

# The two markets the study compares, and the third one the city price mart adds.
STUDY_MARKETS = ("Boston", "Seattle")
PRICE_MARKETS = ("Boston", "Seattle", "San Francisco")

# The autumn season: nights strictly after 2016-09-05 and strictly before 2017-01-03.
SEASON_FIRST = _dt.date(2016, 9, 6)
SEASON_LAST = _dt.date(2017, 1, 2)

# The weather window: 2016-01-01 through 2018-01-01, both included.
WEATHER_FIRST = _dt.date(2016, 1, 1)
WEATHER_LAST = _dt.date(2018, 1, 1)

# Sentiment labels: compound >= 0.05 is positive, <= -0.05 negative, else neutral.
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

# Comment texts that the lake treats as a missing comment.
MISSING_COMMENT_TOKENS = ("NA", "N/A", "NULL", "NaN", "n/a")

# The nineteen listing columns the warehouse keeps, in order.
WAREHOUSE_LISTING_COLUMNS = (
    "id", "price", "neighbourhood_group_cleansed", "city", "state", "market",
    "country", "property_type", "room_type", "accommodates", "bathrooms",
    "bedrooms", "beds", "bed_type", "square_feet", "minimum_nights",
    "maximum_nights", "number_of_reviews", "review_scores_rating",
)

# The nine numeric listing attributes the statistics use, in order.
NUMERIC_LISTING_COLUMNS = (
    "accommodates", "bathrooms", "bedrooms", "beds", "square_feet",
    "minimum_nights", "maximum_nights", "number_of_reviews",
    "review_scores_rating",
)

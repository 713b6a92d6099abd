"""Domain constants and defaults shared across jobs."""

# Page and event names. Each name's index is its code in the app's beacons.
PAGES = ("home", "search", "product", "cart", "checkout", "help", "blog")
EVENTS = ("view", "click", "add_to_cart", "purchase", "bounce")

PURCHASE = "purchase"
FUNNEL_STEPS = ("view", "click", "add_to_cart", "purchase")

# Purchase price bounds: lower inclusive, upper exclusive.
PRICE_RANGE = (5.0, 300.0)

# Sales regions.
REGIONS = ("North", "South", "East", "West")

# Review labels. A binary classifier outputs the probability of the second label.
SENTIMENTS = ("negative", "positive")

SESSION_GAP_MINUTES = 30
SEED = 42

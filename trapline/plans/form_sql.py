"""DuckDB reference query for the past-form features of :mod:`trapline.plans.form`, with one window per category."""

_CATEGORIES = dict(
    dog="selection_id", venue="venue", grade="race_grade", draw="venue, distance, trap"
)

_KNOWN_RESULTS_WINDOW = "ORDER BY race_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 46 MINUTE PRECEDING"

_FEATURES = ", ".join(
    f"""count(won) OVER (PARTITION BY {columns} {_KNOWN_RESULTS_WINDOW}) AS {name}_runs,
    (count(*) FILTER (won) OVER (PARTITION BY {columns} {_KNOWN_RESULTS_WINDOW}) + 1) / ({name}_runs + 6) AS {name}_rate"""
    for name, columns in _CATEGORIES.items()
)

PAST_FORM_FEATURES = f"SELECT market_id, selection_id, {_FEATURES} FROM predictions"

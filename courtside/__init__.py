"""courtside: Spark-native analytics and prediction for head-to-head contests.

The library cleans raw season statistics (CSV lines) and fixed-width game
results into a team-season dimension and a game fact, builds side-by-side and
difference features for every matchup, and trains, evaluates and scores a win
classifier with MLlib. Every step is a DataFrame plan; the driver only ever
sees small, explicitly requested results.
"""

__version__ = "0.1.0"

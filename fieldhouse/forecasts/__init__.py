"""Models fitted to the loaded tables: team ratings, dollar values and matchup odds."""

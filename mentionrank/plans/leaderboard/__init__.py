"""The weekly leaderboard and its history."""

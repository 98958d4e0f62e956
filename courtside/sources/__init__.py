"""Readers for the raw landing data: statistics CSV lines, fixed-width game
result lines and matchup requests, either from landing tables or from folders
of delivered files."""

from courtside.sources.files import read_game_text_folder, read_stat_csv_folder
from courtside.sources.landing import LANDING_TABLES, read_landing_table

__all__ = ["LANDING_TABLES", "read_game_text_folder", "read_landing_table", "read_stat_csv_folder"]

"""Jobs that back up tables, restore them and compare them with a backup."""

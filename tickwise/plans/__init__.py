"""Jobs over a data folder: each takes (spark, folder) and returns a lazy DataFrame."""

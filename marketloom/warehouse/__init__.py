"""The warehouse: six stored tables, and the views, routines and morning brief built on them."""

"""The warehouse layers and the reports built on them."""

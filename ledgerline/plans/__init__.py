"""Plans: the silver, gold and load steps and the reports built on them."""

"""Jobs on the country panel, which has one observation per country and year."""

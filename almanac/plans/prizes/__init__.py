"""Jobs for the prize table, where each row has a nested array of laureates."""

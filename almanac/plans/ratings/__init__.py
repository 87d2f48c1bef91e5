"""Jobs for the ratings fact table and its book and reader dimensions."""

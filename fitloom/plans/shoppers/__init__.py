"""Shoppers: customer segmentation by income and spending."""

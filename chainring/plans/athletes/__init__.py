"""Jobs for athlete data: daily wellness and sport settings."""

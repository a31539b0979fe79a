"""Jobs for processing text corpora and log files."""

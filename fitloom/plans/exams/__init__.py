"""Exam scores: regression, feature ablation and student clustering."""

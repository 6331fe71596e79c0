"""Spark pipelines that turn raw tables into validated predictions and recommendations."""

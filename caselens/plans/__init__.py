"""Pipelines and reports built from the operators, with the notification-form preset."""

"""Audits that detect data, wave plan and cloud tenant issues that must be fixed before migration."""

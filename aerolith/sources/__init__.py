"""Readers: raw history (tables or raw JSON layouts), recorded API responses, place lists."""

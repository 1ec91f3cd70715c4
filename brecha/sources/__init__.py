"""Readers for the landed tables: payloads, price bars, the venue lookup and history."""

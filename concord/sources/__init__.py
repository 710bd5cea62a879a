"""Readers for stored tables, landed deliveries and raw register archives."""

"""Readers, writers and schemas for job inputs and outputs."""

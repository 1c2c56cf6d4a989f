"""Readers and writers for exports, logs, requests, uploads, saved models and job outputs."""

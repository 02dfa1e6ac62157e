"""Readers and writers for exports, feeds, collections, versioned tables and models."""

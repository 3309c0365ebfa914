"""Queries over the bike-share tables: stations and trips."""

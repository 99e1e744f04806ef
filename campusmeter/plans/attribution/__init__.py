"""Attribute people, department names and projects to faculties."""

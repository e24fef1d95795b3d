"""Briefings, prompts and answers for analysts' questions."""

SELECT field, value_text, code FROM vocabulary

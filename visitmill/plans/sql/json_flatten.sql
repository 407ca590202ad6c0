SELECT split, field, n_values, min_text, max_text FROM field_profile WHERE contains(field, '.')

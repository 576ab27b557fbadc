SELECT columnid, tokens, terms FROM {training_set | tokenized} WHERE tweet IS NOT NULL

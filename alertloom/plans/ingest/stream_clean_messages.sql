SELECT sent_at, id, created_at, text FROM {feed_records | messages | preprocessed}

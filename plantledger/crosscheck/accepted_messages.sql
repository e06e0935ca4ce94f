SELECT * FROM keyed_messages WHERE is_accepted

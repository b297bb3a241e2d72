-- Each event of the feed once, in the shape of a transaction whose id is the event's.
SELECT DISTINCT event_id AS id, * EXCLUDE (id, event_id, received_at) FROM incoming_transactions

SELECT message_id AS record_id, s.* EXCLUDE (message_id),
       time_bucket(INTERVAL 30 SECOND, appended_at::TIMESTAMP) + INTERVAL 30 SECOND AS computed_at
FROM (${score_stream_to_signal_topic}) s JOIN trade_messages USING (message_id)

SELECT message_id, server_id, action, blanks, job_on FROM decisions

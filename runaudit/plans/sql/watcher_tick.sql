SELECT * FROM ticked_requests

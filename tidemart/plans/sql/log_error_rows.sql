SELECT msg_offset, failure.*, device.mid, device.version_code, page.page_id, ts, payload
FROM app_messages
WHERE is_error

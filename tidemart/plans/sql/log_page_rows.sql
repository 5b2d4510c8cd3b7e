SELECT msg_offset, device.*, page.*, ts FROM app_messages WHERE is_page

SELECT msg_offset, device.*, launch.*, ts FROM app_messages WHERE is_start
